"""Click log operators: reports, trends, user behaviour and estimates."""
