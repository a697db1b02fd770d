"""Multi-step batch jobs. Each takes its inputs, run time and output locations as arguments."""
