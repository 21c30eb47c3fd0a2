"""Tables updated incrementally from the nightly loads instead of by a full refresh."""
