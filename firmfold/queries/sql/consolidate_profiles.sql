WITH chosen AS {{golden_record}} FROM {{repaired chosen}}
