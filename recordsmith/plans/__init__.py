"""End-to-end batch jobs; each *_job function reads its tables from a folder."""
