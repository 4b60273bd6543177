"""End-to-end jobs: batch load, report run, audit run, and runnable query catalog."""
