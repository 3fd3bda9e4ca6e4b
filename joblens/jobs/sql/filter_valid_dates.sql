-- Dump rows with present, non-epoch arrival, start and end times.
SELECT source_file, jid, adt, sdt, edt FROM job_dump WHERE coalesce(adt IS NOT NULL AND adt <> '' AND NOT starts_with(adt, '1970'), false) AND coalesce(sdt IS NOT NULL AND sdt <> '' AND NOT starts_with(sdt, '1970'), false) AND coalesce(edt IS NOT NULL AND edt <> '' AND NOT starts_with(edt, '1970'), false)
