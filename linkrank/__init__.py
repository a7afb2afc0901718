"""Link analysis for large directed graphs on Apache Spark."""
