"""Data quality: tests that gate a build, and audits that diagnose data issues."""
