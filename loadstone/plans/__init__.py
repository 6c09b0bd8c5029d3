"""The jobs that fetch, validate, load and publish the feeds."""
