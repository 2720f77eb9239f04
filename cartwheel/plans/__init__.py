"""End-to-end jobs and runs of the operators over a dataset folder."""
