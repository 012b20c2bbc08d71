SELECT id, tipo, if(tipo = 'estacionamiento', 'EST', 'DEP') AS tipo_item FROM unidades
