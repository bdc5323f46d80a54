"""CSV lines and raw files, the attribute catalog, versioned tables and models."""
