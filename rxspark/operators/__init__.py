"""Generic distributed operators that Spark lacks, independent of the prescribing domain."""
