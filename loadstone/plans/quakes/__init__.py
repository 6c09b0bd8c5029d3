"""Jobs that load daily seismic CSV responses into staging, history and the four event tables."""
