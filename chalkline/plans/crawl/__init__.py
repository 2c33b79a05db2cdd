"""Jobs that extract landed listing and review pages into the raw layer and track crawl progress."""
