"""Models fitted to the seismic catalog."""
