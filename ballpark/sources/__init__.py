"""Sources and sinks: text folders, schedule tables and keyed stores."""
