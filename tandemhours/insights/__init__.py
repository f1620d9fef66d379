"""Supplementary analytics: exact minutes, workloads, clinics, care networks and estimates."""
