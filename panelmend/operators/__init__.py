"""Generic DataFrame operators. Keys, ordering and thresholds are arguments; no input column names are hard-coded."""
