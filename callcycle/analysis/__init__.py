"""Analyses built on the data model: behaviour, rule sensitivity, territories and forecasts."""
