"""Tables updated incrementally from streams of sessions and check results."""
