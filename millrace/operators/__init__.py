"""DataFrame operators shared by the jobs. None requires an entire group to fit in one task."""
