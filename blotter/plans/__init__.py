"""The analyses, one module per subject; each has DataFrame functions and table jobs."""
