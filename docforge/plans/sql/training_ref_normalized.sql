-- Training rows with times as UTC text and decimals as doubles.
SELECT training_object_id,
       training_type,
       active_inactive_flag,
       event_number,
       training_title,
       CAST(training_hours AS DOUBLE) AS training_hours,
       CAST(training_price AS DOUBLE) AS training_price,
       training_provider,
       firm_or_local,
       delivery_method,
       course_owner_firmwide_learning,
       course_owner_local_office,
       klp_framework,
       course_priority,
       course_level,
       target_audience,
       training_description1,
       training_description2,
       source_system,
       training_availability,
       source_deeplink,
       marketing_description,
       strftime(creation_date, '%Y-%m-%dT%H:%M:%SZ') AS creation_date,
       strftime(update_date, '%Y-%m-%dT%H:%M:%SZ') AS update_date,
       is_latest_training_version,
       register_and_launch_deeplink,
       training_version_relationship
FROM training_ref
