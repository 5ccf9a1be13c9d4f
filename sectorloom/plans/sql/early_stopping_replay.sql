WITH epochs AS (
    SELECT run_id, generate_subscripts(losses, 1)::INT AS epoch, unnest(losses).val_loss AS logged
    FROM model_runs
), marked AS (
    SELECT *, loss < coalesce(min(loss) OVER (
                  PARTITION BY run_id ORDER BY epoch
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ), 'infinity') AS improves
    FROM (SELECT *, if(isfinite(logged), logged, NULL) AS loss FROM epochs WHERE epoch <= 30)
), progress AS (
    SELECT run_id, epoch AS last_epoch, max(epoch) FILTER (improves) OVER w AS best_epoch,
           min(loss) OVER w AS best_val_loss
    FROM marked
    WINDOW w AS (PARTITION BY run_id ORDER BY epoch)
)
SELECT run_id, last_epoch, last_epoch - coalesce(best_epoch, 0) >= 5 AS stopped_early, best_epoch,
       best_val_loss
FROM progress
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY stopped_early DESC, if(stopped_early, last_epoch, -last_epoch)
) = 1
