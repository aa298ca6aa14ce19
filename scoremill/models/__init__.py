"""Models of player and team behaviour, trained and applied on Spark."""
