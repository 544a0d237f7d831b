"""Driver jobs covering activity, earnings, teams and vehicles."""
