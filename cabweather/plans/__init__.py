"""End-to-end jobs: each reads the input tables of a data folder and
returns (and, where the job stores output, writes) its result."""
