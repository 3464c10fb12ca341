"""The array code that corpus operators run inside their tasks, on pieces of bounded size."""
