"""DataFrame-to-DataFrame operators over game logs, schedules and team-seasons."""
