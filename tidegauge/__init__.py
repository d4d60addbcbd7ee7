"""Product analytics and traffic monitoring for an app with a news feed and a messenger."""

from tidegauge.sources.events import Events, read_events

__all__ = ["Events", "read_events"]
