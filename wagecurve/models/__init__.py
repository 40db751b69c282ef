"""Statistical models of pay, each fitted to all series in one distributed job."""
