"""General-purpose DataFrame operators that Spark lacks, independent of the billing domain."""
