"""Jobs that load the polled JSON feeds (people and jokes) into tables with surrogate ids."""
