"""DataFrame operators shared by the jobs and reports."""
