"""Column names, field positions and fixed schemas of the baseball data.

Game logs and schedules arrive as comma-separated text lines. Positions below are
0-based indexes into a line split at every comma.
"""

from __future__ import annotations

# Positions read from a game-log line.
GAME_DATE = 0
GAME_NUMBER = 1
GAME_VISITING_TEAM = 3
GAME_VISITING_LEAGUE = 4
GAME_HOME_TEAM = 6
GAME_HOME_LEAGUE = 7
GAME_VISITING_SCORE = 9
GAME_HOME_SCORE = 10
GAME_VISITING_HOME_RUNS = 25
GAME_HOME_HOME_RUNS = 53

# A game-log line must reach the last position read above.
GAME_MIN_FIELDS = GAME_HOME_HOME_RUNS + 1

# Integer fields of a game-log line, with the column name each becomes.
GAME_INT_FIELDS = {
    "visiting_score": GAME_VISITING_SCORE,
    "home_score": GAME_HOME_SCORE,
    "visiting_home_runs": GAME_VISITING_HOME_RUNS,
    "home_home_runs": GAME_HOME_HOME_RUNS,
}

# Text fields that say which game a line is about.
GAME_TEXT_FIELDS = {
    "date": GAME_DATE,
    "game_number": GAME_NUMBER,
    "visiting_team": GAME_VISITING_TEAM,
    "visiting_league": GAME_VISITING_LEAGUE,
    "home_team": GAME_HOME_TEAM,
    "home_league": GAME_HOME_LEAGUE,
}

# A team's batting figures stand together in this order, the visitor's from position 21
# and the home team's from position 49.
BATTING_MEASURES = [
    "at_bats",
    "hits",
    "doubles",
    "triples",
    "home_runs",
    "runs_batted_in",
    "sacrifice_hits",
    "sacrifice_flies",
    "hit_by_pitch",
    "walks",
    "intentional_walks",
    "strikeouts",
    "stolen_bases",
    "caught_stealing",
    "double_plays",
    "interference",
    "left_on_base",
]
GAME_VISITING_BATTING = 21
GAME_HOME_BATTING = 49

# Starting line-ups: nine players a team, each with an id, a name and a position.
LINEUP_PLAYERS = 9
GAME_VISITING_LINEUP = 105
GAME_HOME_LINEUP = 132

# Schedule columns in the order of their text positions 0 to 11.
SCHEDULE_TEXT_COLUMNS = [
    "game_date",
    "game_number",
    "day_of_week",
    "visiting_team",
    "visiting_league",
    "visitor_game_num",
    "home_team",
    "home_league",
    "home_game_num",
    "time_of_day",
    "postponed",
    "makeup_date",
]

# Schedule columns in the order the schedule store keeps them.
SCHEDULE_STORE_COLUMNS = [
    "game_date",
    "visiting_team",
    "home_team",
    "day_of_week",
    "game_number",
    "home_game_num",
    "home_league",
    "makeup_date",
    "postponed",
    "time_of_day",
    "visiting_league",
    "visitor_game_num",
]

# Labels of the schedule description, each with the column whose value follows it,
# in display order.
SCHEDULE_DESCRIPTION_LABELS = [
    ("game date", "game_date"),
    ("game number", "game_number"),
    ("days of week", "day_of_week"),
    ("visiting team", "visiting_team"),
    ("visiting league", "visiting_league"),
    ("visitor game", "visitor_game_num"),
    ("home team", "home_team"),
    ("home league", "home_league"),
    ("home game num", "home_game_num"),
    ("time of day", "time_of_day"),
    ("postponed", "postponed"),
    ("makeup date", "makeup_date"),
]

SCHEDULE_VISITING_TEAM = SCHEDULE_TEXT_COLUMNS.index("visiting_team")
SCHEDULE_HOME_TEAM = SCHEDULE_TEXT_COLUMNS.index("home_team")
SCHEDULE_TIME_OF_DAY = SCHEDULE_TEXT_COLUMNS.index("time_of_day")

# A schedule line must reach the time of day.
SCHEDULE_MIN_FIELDS = SCHEDULE_TIME_OF_DAY + 1

# Time-of-day code of a day game, compared exactly.
DAY_GAME = "d"

STATISTICS_COLUMNS = [
    "pearson",
    "home_runs_mean",
    "home_runs_stddev",
    "home_runs_variance",
    "winning_percentage_mean",
    "winning_percentage_stddev",
    "winning_percentage_variance",
]

# Text files are read into this single column.
TEXT_COLUMN = "value"
