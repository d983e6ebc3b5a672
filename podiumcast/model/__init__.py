"""The podium model: fitting, scoring, inspection and evaluation."""
