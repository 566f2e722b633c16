"""DataFrame -> DataFrame building blocks of the report jobs."""
