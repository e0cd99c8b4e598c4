"""Document language identification."""
