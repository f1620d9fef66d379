"""Output sinks: tables with atomic commits, report sheets and the report store."""
