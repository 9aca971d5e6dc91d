"""Models trained on historical worksheets. Each reports its performance on held-out examples."""
