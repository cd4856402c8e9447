-- Training rows under the catalogue's field names.
SELECT training_object_id AS trainingObjectId,
       training_type AS trainingType,
       active_inactive_flag AS activeInactiveFlag,
       event_number AS eventNumber,
       training_title AS trainingTitle,
       training_hours AS trainingHours,
       training_price AS trainingPrice,
       training_provider AS trainingProvider,
       firm_or_local AS firmOrLocal,
       delivery_method AS deliveryMethod,
       course_owner_firmwide_learning AS courseOwnerFirmwideLearning,
       course_owner_local_office AS courseOwnerLocalOffice,
       klp_framework AS klpFramework,
       course_priority AS coursePriority,
       course_level AS courseLevel,
       target_audience AS targetAudience,
       training_description1 AS trainingDescription1,
       training_description2 AS trainingDescription2,
       source_system AS sourceSystem,
       training_availability AS trainingAvailability,
       source_deeplink AS sourceDeeplink,
       marketing_description AS marketingDescription,
       creation_date AS createDate,
       update_date AS updateDate,
       is_latest_training_version AS isLatestTrainingVersion,
       register_and_launch_deeplink AS registerAndLaunchDeeplink,
       training_version_relationship AS trainingVersionRelationship
FROM training_ref
