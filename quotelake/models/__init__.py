"""Statistical models fitted to the quote history."""
