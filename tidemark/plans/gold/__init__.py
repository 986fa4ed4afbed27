"""Gold layer: the daily fact table and a table of each subnet's latest row with its risk rank."""
