"""Table operators: redirects, changes, pages, corpus, links, conflicts, sessions."""
