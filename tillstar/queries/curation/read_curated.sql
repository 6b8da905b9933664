{{curation/master_dataset}}
