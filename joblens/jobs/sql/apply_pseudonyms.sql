-- Dump identifiers replaced through the stored map; unknown or null values give null.
SELECT d.source_file,
       (SELECT label FROM prior_map m WHERE m.feature = 'jid' AND m.value = d.jid) AS jid,
       (SELECT label FROM prior_map m WHERE m.feature = 'usr' AND m.value = d.usr) AS usr,
       (SELECT label FROM prior_map m WHERE m.feature = 'jnam' AND m.value = d.jnam) AS jnam,
       (SELECT label FROM prior_map m WHERE m.feature = 'jobenv_req' AND m.value = d.cr_jobenv_req) AS jobenv_req
FROM job_dump d
