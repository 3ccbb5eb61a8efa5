"""Transform raw listings into staging rows. Each step adds or replaces columns and passes the rest through."""
