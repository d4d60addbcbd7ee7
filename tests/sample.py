"""A small one-week sample of events, including rows on day and time bucket boundaries."""

from datetime import date, datetime

from tests.building import action, message

AS_OF = datetime(2024, 1, 30, 8, 20)
YESTERDAY = date(2024, 1, 29)

FEED = [
    action("22 09:00:00", 1),
    action("22 09:01:00", 1, "like"),
    action("28 23:59:59", 2, who=(0, 30, "Android")),
    action("29 00:00:00", 1),
    action("29 00:14:59", 1, "like"),
    action("29 00:15:00", 2, who=(0, 30, "Android")),
    action("29 23:59:59", 5, who=(0, 25, "iOS")),
    action("30 08:15:00", 1),
]
MESSAGES = [
    message("22 10:00", 1, 2),
    message("29 00:16", 1, 2),
    message("29 00:17", 1, 2),
    message("29 00:31", 1, 3),
    message("29 00:32", 3, 4, who=(1, 40, "Android")),
]

# User 2 received messages but sent none, and still has one row. User 4 appears only as a recipient.
YESTERDAYS_FACTS = [
    (1, YESTERDAY, 1, 25, "iOS", 1, 1, 3, 2, 0, 0),
    (2, YESTERDAY, 0, 30, "Android", 0, 1, 0, 0, 2, 1),
    (3, YESTERDAY, 1, 40, "Android", 0, 0, 1, 1, 1, 1),
    (4, YESTERDAY, None, None, None, 0, 0, 0, 0, 1, 1),
    (5, YESTERDAY, 0, 25, "iOS", 0, 1, 0, 0, 0, 0),
]
