"""Table operators: joins, dedupe, cleaning, monthly totals, leaderboards and checks."""
