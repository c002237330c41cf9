"""DataFrame transformations that join, aggregate or sort rows."""
