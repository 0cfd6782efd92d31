"""Writers of report folders."""
