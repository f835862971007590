"""Sources: dataset specs, export-line readers and the conform step."""
