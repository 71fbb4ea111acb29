"""Models trained on vessel movement data. Each can be saved and applied to new data."""
