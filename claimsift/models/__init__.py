"""Models used in the workflow: text encoders, the baseline classifier and judge clients."""
