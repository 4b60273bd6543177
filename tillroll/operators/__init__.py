"""DataFrame operators: profiling, cleaning, validation, modelling, merging, audits, reports."""
