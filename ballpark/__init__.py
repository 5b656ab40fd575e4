"""Baseball schedule and game-log analytics on Spark.

Reads delimited schedule and game-log text, splits out a team's away and home day
games, rolls game logs up into team-season totals and measures how home runs
relate to winning percentage.
"""

__version__ = "0.1.0"
