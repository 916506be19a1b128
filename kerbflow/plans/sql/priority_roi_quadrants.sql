-- uses: junction_roi_report
SELECT junction_name, priority_score, roi_ratio, median(priority_score) OVER () AS median_priority,
    median(roi_ratio) OVER () AS median_roi,
    CASE WHEN priority_score IS NOT NULL THEN
        if(priority_score >= median_priority, 'high', 'low') || '_priority_'
            || if(roi_ratio >= median_roi, 'high', 'low') || '_roi'
    END AS quadrant
FROM junction_roi_report
