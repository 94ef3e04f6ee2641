"""Read-only audits, profiles and analyses of the sources, the run log and the warehouse."""
