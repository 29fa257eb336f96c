"""DataFrame-to-DataFrame analyses and checks over the retail tables."""
