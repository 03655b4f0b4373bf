"""Generic DataFrame operators used to build the plans. They contain no crop-specific logic."""
