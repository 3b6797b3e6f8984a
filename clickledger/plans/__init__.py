"""Multi-step batch jobs that write tables: history, loads, the daily run and maintenance."""
