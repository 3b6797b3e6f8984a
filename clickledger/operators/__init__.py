"""Reusable DataFrame transformations shared by reports, jobs and streams."""
