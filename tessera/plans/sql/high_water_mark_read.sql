SELECT (SELECT max(last_load) FROM load_marks) AS last_load,
       (SELECT max(set_at) FROM load_marks
         WHERE last_load = (SELECT max(last_load) FROM load_marks)) AS set_at
