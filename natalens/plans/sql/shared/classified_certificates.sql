WITH received AS ${certificates}
SELECT * FROM ${classes}
