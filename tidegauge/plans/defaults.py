"""Default reference time for plans. Nothing reads the wall clock, so any past day can be rerun."""

from datetime import datetime

# The timestamp that plans treat as "now" unless given another ``as_of``. The reference SQL queries
# assume this value.
AS_OF = datetime(2024, 1, 30, 8, 20)
