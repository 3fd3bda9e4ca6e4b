"""DataFrame -> DataFrame operators of the job-log pipeline."""
