"""Audits and analyses of the feeds and warehouse tables."""
