-- Lines are weighed against the start of their year, so that no power of two overflows.
WITH lines AS (
    SELECT timesheet_id, project_id, recorded_at, hours_worked,
           date_trunc('year', recorded_at) AS era,
           (epoch_us(recorded_at) - epoch_us(era::TIMESTAMP)) / (30 * 86400e6) AS halvings
    FROM timesheet JOIN deliverable USING (deliverable_id)
    WHERE hours_worked > 0 AND project_id IS NOT NULL
), eras AS (
    SELECT project_id, era, sum(hours_worked::DOUBLE * pow(2, halvings)) AS weight
    FROM lines GROUP BY ALL
), brought AS (
    SELECT this.project_id, this.era,
           coalesce(sum(earlier.weight * pow(0.5, date_diff('day', earlier.era, this.era) / 30)), 0)
               AS weight
    FROM eras AS this
    LEFT JOIN eras AS earlier ON earlier.project_id = this.project_id AND earlier.era < this.era
    GROUP BY ALL
)
SELECT timesheet_id, project_id,
       pow(0.5, halvings) * (weight + sum(hours_worked::DOUBLE * pow(2, halvings)) OVER (
           PARTITION BY project_id, era ORDER BY recorded_at, timesheet_id)) AS carried_hours,
       (sum(hours_worked) OVER (PARTITION BY project_id ORDER BY recorded_at, timesheet_id))
           ::DECIMAL(18, 1) AS running_hours
FROM lines JOIN brought USING (project_id, era)
