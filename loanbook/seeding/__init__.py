"""Generate test data from a real loan book by injecting defects and assigning new keys."""
