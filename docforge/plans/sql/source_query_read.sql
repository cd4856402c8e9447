-- The training source's 27 columns, every row.
SELECT training_object_id, training_type, active_inactive_flag, event_number, training_title, training_hours, training_price, training_provider, firm_or_local, delivery_method, course_owner_firmwide_learning, course_owner_local_office, klp_framework, course_priority, course_level, target_audience, training_description1, training_description2, source_system, training_availability, source_deeplink, marketing_description, creation_date, update_date, is_latest_training_version, register_and_launch_deeplink, training_version_relationship
FROM training_ref
